"""Structured Streaming jobs over the live feed and the live reading documents.

* ``sources``  stream readers with explicit schemas and a run helper;
* ``feed``     new readings of the feed stream, told apart in a state store;
* ``jobs``     the streaming jobs, each a function of ``(spark, tables_dir)``.

Progress lives in checkpoint folders under the session's shared checkpoint
folder, and every sink is written so that replaying a micro-batch after a
restart changes nothing.
"""
