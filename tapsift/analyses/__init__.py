"""Network traffic analyses, implemented as DataFrame transformations.

Analyses write only intermediate tables. Unless documented otherwise, they skip packets without a
timestamp or size, count duplicate rows, compare strings exactly and treat null as a distinct value.

Before a window function or pandas UDF runs over a host, flow or value, the input is pre-aggregated
to one row per time bucket. Group size is therefore bounded by the number of buckets, regardless of
packet count.
"""
