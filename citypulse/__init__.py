"""citypulse: Spark jobs for city operations data.

Transit bunching, traffic congestion context, a property data warehouse,
server-log reports, accident-report text mining, customer scoring and
stored web-page extraction, all expressed as DataFrame plans.
"""

__version__ = "0.1.0"
