"""K-means, Gaussian mixtures, DBSCAN and HDBSCAN, with cluster quality metrics and hyperparameter search.

Each algorithm fits multiple configurations in the same Spark jobs and returns *labels*: rows of ``labeling``
(the configuration index), ``site`` (a distinct point) and ``cluster``. Noise points are omitted.
"""

NOISE = -1
