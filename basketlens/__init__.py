"""basketlens: order-line analytics, return-risk modelling and customer segmentation on Spark.

Every operator is a DataFrame -> DataFrame function (usable with ``DataFrame.transform``);
learned steps split into a small fitted state and a projection that applies it.
"""

__version__ = "0.1.0"
