"""revmine: review, basket and rating mining on Spark DataFrames.

Operators take DataFrames and return DataFrames; their core work runs on
Spark executors. ``revmine.plans`` wires the operators to folders of tables,
``revmine.streaming`` keeps review statistics current over a stream, and
``revmine.cli`` exposes the end-to-end jobs on the command line.
"""

__version__ = "0.1.0"
