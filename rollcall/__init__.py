"""rollcall: who has gone quiet in a team's commit feed.

The package reads a chat feed in which a bot posts code-host push
notifications, extracts the commit authors, resolves them through an alias
file, keeps a roster of everyone ever seen, and reports for each day who
committed, who was new and who was absent.  Every step is a DataFrame
transformation, so the same operators run in batch over stored history and
on Structured Streaming.

Sub-packages:

* ``functions`` - Column helpers (keyword gate, JSON decoding, line and
  author extraction, windows and labels).
* ``sources``   - fixed-schema readers for the landed tables and text files.
* ``operators`` - DataFrame-to-DataFrame operators (frames, extraction,
  aliases, activity, history, quality, approximations).
* ``plans``     - whole reports assembled from the operators.
* ``sinks``     - report, roster, frame and quarantine writers.
* ``streaming`` - the continuous monitor and the streaming ingest jobs.
* ``jobs``      - ready-to-run jobs taking ``(spark, root)`` where ``root``
  is a folder holding the landed tables.
"""

__version__ = "0.1.0"
