"""Operations of a training-text pipeline: cleaning, de-duplication, packing and storage.

Each module holds one operator with a general interface, and a function of
``(spark, sf_dir)`` that applies it to the stored tables with production parameters.
"""
