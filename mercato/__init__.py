"""mercato: a Spark-native medallion pipeline and analytics library for marketplace orders.

Raw (bronze) order tables are cleaned into silver tables, joined into a gold star schema,
validated, published to files or a JDBC warehouse, and analysed. Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
