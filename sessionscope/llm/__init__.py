"""Operations that prepare text corpora for language-model training.

Each module holds one operator that works on DataFrames of any size;
``queries`` applies them to stored tables.  Intermediate tables go to the
shared folder named by ``spark.checkpoint.dir``.
"""
