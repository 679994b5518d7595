"""Access-log analytics for an object store that serves static assets.

The package turns raw storage access-log lines into a deduplicated request
history, compares that history with the listing of the asset store, and
reports usage, unused and unknown assets, failed requests and rejected log
lines, in batch or as new log files arrive. It also audits template sources
for the scripts they load from the asset host.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst can push filters, prune columns and
choose join strategies. Only the modules in ``sources`` and ``sinks`` touch
storage.
"""

__version__ = "0.1.0"
