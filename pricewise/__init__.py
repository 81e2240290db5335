"""pricewise: pricing and advertising analytics for marketplace sellers on Spark.

From raw order lines, daily advertising reports and per-unit product costs the
package derives, per seller tenant (user and marketplace) and SKU: what was
earned in the trailing 60 days, how demand responded to price, which price
would earn the most revenue or profit, and whether more advertising would pay.

Every operator is a pure function from DataFrames to a DataFrame, built from
Spark's own relational operators so Catalyst plans it and the work runs on the
executors. ``pricewise.plans`` wires the operators into the stored reports and
the jobs that refresh them; ``pricewise.streaming`` keeps daily facts current
as rows arrive.
"""

from pricewise.config import Thresholds, DEFAULT_THRESHOLDS

__all__ = ["Thresholds", "DEFAULT_THRESHOLDS"]
