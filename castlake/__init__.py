"""Analytics, data-quality checks and dataset generators for a live-video platform, on Spark.

The platform's data is eight tables: users, the channels they own, chats of
channels, messages in chats, subscriptions of users to channels, broadcasts
(streams) and the games played in them. Every operator takes and returns
Spark DataFrames and runs as ordinary Spark jobs.
"""
