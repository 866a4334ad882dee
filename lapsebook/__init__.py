"""Commission and breakage analytics for prepaid lesson subscriptions, on Spark.

A payment buys lesson hours for one billing cycle. Booked hours earn a commission; hours still
unbooked when the cycle closes are recognized at full price as breakage revenue.
"""

from lapsebook.plans.models import Models
from lapsebook.settings import Settings
from lapsebook.sources.tables import Sources, read_sources

__all__ = ["Models", "Settings", "Sources", "read_sources"]
