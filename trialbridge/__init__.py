"""trialbridge: clinical-trial master-data synchronisation on Spark.

Moves and checks master data between a trial management system (the source,
"CTMS") and a clinical data management system (the target, "CDMS"):

* study sync: eligible studies changed since a cursor, labelled by partner
  organisation (``trialbridge.plans.study_sync``);
* study creation: one create request per study, delivered from the executors,
  then reconciled against the target snapshot (``trialbridge.plans.study_create``);
* person export: site-staff assignments role-mapped into the 29-column user
  import template (``trialbridge.plans.person_export``);
* user import: the template validated against study, site and user snapshots,
  gated per file and packed into bounded bulk requests
  (``trialbridge.plans.user_import``).

Every job is a DataFrame plan; the functions in ``trialbridge.operators`` take
and return DataFrames, and the ``trialbridge.plans`` modules wire them to the
landed tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Python steps (delivery, per-extract stream state, replay senders) run in
# Spark's Python workers. Shipping this package's functions by value means the
# workers need no installed copy of it, whatever the driver's working folder.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
