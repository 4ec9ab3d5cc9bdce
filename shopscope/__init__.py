"""shopscope: e-commerce shopper-behaviour analytics on Apache Spark.

From raw tables of users, products, orders and click-stream events the package
cleans and validates the data, then computes traffic trends, sales rankings,
conversion funnels, RFM (recency, frequency, monetary) segments, per-user
features, k-means segments with model comparison and PCA, and demographic
portraits.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
