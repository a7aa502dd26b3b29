"""carepulse: Spark jobs for campus health-centre visit analytics.

Raw visit exports are audited, cleaned and typed in one lazy plan; service-month
capacity, an access matrix, nineteen named analyses, headline KPIs, insights,
an action table, member histories, view frames and a monthly report are all
derived from that cleaned table with Spark's built-in operators.
"""

__version__ = "0.1.0"
