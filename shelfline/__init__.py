"""shelfline: lending-library analytics and record keeping as Spark DataFrame jobs.

Reports, change rules, data-quality checks, desk operations and streams over the
library's tables (books, members, loans, fines, reservations and their change feeds).
"""

__version__ = "0.1.0"
