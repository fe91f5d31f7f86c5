"""mercato: a PySpark engine for consolidating retail sales feeds into
validated Silver records, lifecycle measures, daily Gold KPIs and checks."""
