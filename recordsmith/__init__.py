"""Rule-driven cleaning of semi-structured records on Spark.

Validate raw JSON messages, derive stable keys, expand composite fields,
normalize free text into canonical values, nest related fields and route
each message to an accepted or rejected output, with the same DataFrame plan
for batch tables and Structured Streaming.
"""
