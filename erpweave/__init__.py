"""erpweave: harmonize raw ERP extracts into shared supply-chain data products on Spark.

The library reads table extracts of several ERP systems, stages and joins material, plant,
valuation and production-order tables, and publishes two products in one shared schema: local
materials per plant with prices, and order items with on-time-delivery measures. Around them it
offers data-quality checks, delivery reports, change-document analytics and streaming variants.
Every transform takes and returns lazy DataFrames built from Spark's own operators.
"""

__version__ = "0.1.0"
