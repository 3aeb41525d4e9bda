"""Credit-risk analytics on Spark.

Profiles transaction tables, derives calendar, per-customer and
weight-of-evidence features, builds a proxy risk label by clustering
customers on recency, frequency and spend, tunes and compares logistic
and gradient-boosted classifiers, and scores tables or streams into risk
probabilities and loan decisions.  Everything runs as DataFrame, SQL,
Spark ML and Structured Streaming jobs.
"""

__version__ = "0.1.0"
