"""actlens: user-activity analytics on Spark DataFrames.

Install-log analytics and association rules, item-based recommendation,
running and windowed analytics over access-log and text streams, graph
ranking, and feature preparation with regression, classification and
clustering, plus the readers and sinks those jobs need.
"""

__version__ = "0.1.0"
