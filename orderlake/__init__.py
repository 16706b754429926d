"""orderlake: a Spark-native sales analytics engine for ERP sales documents.

The package turns nested ERP documents (customers, items, quotations, sales
orders and sales invoices) into flat Silver tables, incrementally loaded
staging tables, type-2 history and a star schema, and computes order backlog,
delivery, receivables and quotation reports, demand and revenue forecasts and
data-quality checks from them.

Every operator is a function from DataFrames to a DataFrame.  Only
``orderlake.sources`` and ``orderlake.sinks`` touch storage, and time is always
an argument (``as_of``), never the wall clock.
"""

__version__ = "0.1.0"
