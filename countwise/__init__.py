"""countwise: text statistics, keyed regional means and windowed stream means on Spark.

Subpackages:

- ``functions``: column expressions (word extraction, UTF-16 lengths, lenient
  integer parsing, protobuf and text payload codecs, text renderings).
- ``operators``: DataFrame-to-DataFrame transforms built from those expressions.
- ``sources``: reading tables, text files and file bodies; writing text, tables
  and topic folders.
- ``streaming``: Structured Streaming jobs with checkpointed, exactly-once output.
- ``plans``: the runnable jobs, each taking a session and a table folder.
"""

__version__ = "0.1.0"
