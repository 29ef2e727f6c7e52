"""chunkwise: chunk-by-chunk clustering of numeric point streams on Spark.

Points arrive in rounds (chunks).  The first round is screened for extreme
values, a reproducible sample is clustered with farthest-first seeding and
k-medians, every cluster is reduced to a mergeable summary (count, sum and
sum of squares per coordinate), and every later round is absorbed into the
nearest summary by diagonal Mahalanobis distance.  Points that fit nowhere
are retained and get one last, looser chance after the final round.

Every step is a DataFrame operator; all of them work on many models at once,
keyed by a model key (a dataset, or one requested run of a dataset), so one
Spark job advances every model by one step.
"""

from chunkwise.params import ClusterParams

__all__ = ["ClusterParams"]
