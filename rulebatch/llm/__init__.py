"""Operations for preparing language-model training data.

Every module holds one operator with a general interface and one thin report
over the stored tables, a function of ``(spark, root)``.
"""
