"""claimlens: expense-claim risk analytics on Apache Spark.

Claims are validated, scored (a tree model's probability plus explainable
policy rules), moved through their approval lifecycle in bulk, reported on
(queues, weekly trends, department budgets) and used to train, evaluate and
explain the risk models.  Every operator takes and returns DataFrames so that
Catalyst plans the whole job and the work runs on the cluster.
"""

__version__ = "0.1.0"
