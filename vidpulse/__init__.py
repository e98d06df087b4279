"""vidpulse: video-engagement analytics on Apache Spark.

The library turns a video tracker's raw material (seed addresses, stored JSON
and XML responses, comma-joined text logs) into typed tables of counter
snapshots, timed comments and video metadata, and answers four questions over
them:

* which videos lead each sliding window by views, growth and growth ratio;
* how a watchlist of videos compares, window by window, live;
* at what local hour people comment, on workdays and at weekends;
* where on a video's timeline the comments land.

Everything is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, shared by batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
