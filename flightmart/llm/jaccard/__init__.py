"""An exact self-join on the Jaccard similarity of word shingles (Xiao et al., "Efficient similarity
joins for near duplicate detection", 2008). ``join.JaccardJoin`` is the public API.

When sets are sorted by ascending shingle frequency, two similar sets must share a shingle in
their *prefixes*. Boilerplate sorts last, so it generates no candidates. The steps are:

1. ``sets``: Exclude documents whose prefix contains only *private* shingles, which occur nowhere
   else. Deduplicate identical sets. Count shingle frequencies and sort each set rarest first.
2. ``blocks``: Partition the sets into size-bounded blocks, mostly co-locating similar sets. Join on
   prefix shingles to find the *tiles*, or pairs of blocks, in which each set has candidates.
3. ``tiles``: In each tile, apply the length, positional and suffix filters, and verify the remaining pairs.

Each pair of sets belongs to one tile, so it is verified once. A large near-duplicate cluster is spread
over many tiles, and its pairs are never materialized as rows: each tile emits counts and components.
"""
