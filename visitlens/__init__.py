"""visitlens: browser click-log audiences on Spark.

Reads tab-separated click logs, classifies visited hosts with a hand-kept
rule file, and reports habitual audiences per site category, distinct users,
merged counts, and the lines it could not use, as Spark DataFrame plans.
"""

__version__ = "0.1.0"
