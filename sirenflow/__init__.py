"""sirenflow: emergency-dispatch analytics on Spark.

Incidents arrive as raw broker messages, hospitals come from a registry export,
ICU capacity arrives as change events, ambulances report GPS fixes and the road
map is an OpenStreetMap extract. The package turns those inputs into dispatch
decisions (nearest hospitals, drive times, best hospital per severity), road and
routing tables, curated ("silver"/"gold") tables and reporting marts.

Every job is a DataFrame -> DataFrame function; streams and batches share the
same code. Importing the package starts nothing.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
