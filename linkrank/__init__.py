"""linkrank: link analysis of wiki dumps on Apache Spark.

Reads a dump with one page per line, extracts each page's title and links,
ranks pages by damped link-rank updates and reports on the dump, its link
graph and stored ranking runs. Every stage is a DataFrame function built from
Spark built-ins; see README.md for the layout.
"""

__version__ = "0.1.0"
