"""duelens: loan-portfolio delinquency analytics on Apache Spark.

Raw deliveries of borrowers, loans and paid instalments arrive as cumulative
batch files.  duelens validates them, merges them batch by batch into staging,
core and mart layers, flags late or short payments, and answers the monthly
overdue report and its dashboard, data-quality and credit-risk companions.
Every job is a DataFrame plan; nothing is collected to the driver beyond a
handful of batch numbers.
"""

__version__ = "0.1.0"
