"""DataFrame-to-DataFrame transformations.

Two rules guard against data skew when one ticker dominates. First, articles, contracts, downloads and messages
are reduced to one row per ticker and day using map-side partial aggregation. Second, windows partitioned by
ticker run only after that, once partition size is bounded by the number of dates rather than by data volume.
"""
