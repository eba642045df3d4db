"""Approximate nearest neighbours by cosine similarity, using an auto-tuned inverted file (IVF) index.

``index`` assigns items to ``cells`` around k-means centroids, so each query is compared only with
the items in its nearest cells. ``tuning`` uses a sample of the queries to choose how many cells to
probe. ``tiles`` splits the comparisons into tasks of bounded size. The search may miss neighbours,
but the returned scores are exact.

Vectors are held in ``buckets`` and ``weights`` array columns, alongside a unique string ``id``. They
are stored and shuffled in the index's ``Packing`` format, which is also accepted for queries.
"""
