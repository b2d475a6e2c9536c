"""tonefield: text-signal analytics on Spark.

Scores short texts (news headlines, filing sections) onto one [-1, +1]
scale, evaluates scorers against labels and against each other, relates
weekly sentiment to prices, measures filing-language drift, scores
insider "say versus do" divergence and fits two-state hidden-Markov
models per entity panel.  Every job is a DataFrame plan: Catalyst and
Tungsten choose the physical strategy, and Python workers run only where
Unicode normalisation, a user model or a per-entity recursion needs them.

Layout:

* ``functions``  column expressions (cleaning, tokens, weeks, labels, stats)
* ``sources``    explicit schemas, readers, materialised tables
* ``operators``  DataFrame-in / DataFrame-out building blocks
* ``plans``      jobs over a folder of tables, ``job(spark, root)``
* ``streaming``  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
