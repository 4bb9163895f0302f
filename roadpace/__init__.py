"""roadpace: road-speed sensor analytics on Spark.

Reads sensor readings from broker records, text files or typed tables,
validates them, converts m/s to km/h and computes per-sensor and route
average speeds over tumbling, anchored and sliding 30-second windows, with
alerts when a sensor's average speed changes sharply.  Every operator is a
DataFrame -> DataFrame function usable in batch jobs and, where it is
stateless, in Structured Streaming queries.
"""

__version__ = "0.1.0"
