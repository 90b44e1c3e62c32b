"""gaugeworks: gas-meter telemetry on Apache Spark.

Readings of gas meters arrive as loosely typed JSON from a history service,
are landed as a typed table, and are summarised per station, day, series and
band.  Every step is a lazy ``DataFrame -> DataFrame`` function so that whole
runs compile to Spark plans; nothing is collected to the driver.
"""

__version__ = "0.1.0"
