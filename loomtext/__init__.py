"""loomtext: labelled-text classification data work on Spark.

The package turns a corpus of labelled headlines into a trained, evaluated
and servable classifier, with every data step expressed as a Spark job:

* ``sources``   - read and write CSV corpora, review workbooks, vocabularies,
                  label lists and model checkpoints.
* ``functions`` - column expressions (white space, softmax, arg-max, seeded
                  keys) and the per-text tokenizer helper used inside tasks.
* ``operators`` - DataFrame -> DataFrame steps: label dictionaries, exact
                  stratified splits, batches, tokenization, scoring, metrics,
                  training history and the classifier head.
* ``plans``     - end-to-end jobs over a folder of Parquet tables, one per
                  report or dataset the team produces.
* ``streaming`` - Structured Streaming intake and scoring of live text.
"""

__version__ = "0.1.0"
