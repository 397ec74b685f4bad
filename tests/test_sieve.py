"""Check that the key prefilter has no false negatives and few false positives."""

from pyspark.sql.functions import col, count_if, when

from gateclock.operators.sieve import sieved


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000).withColumn("code", when(col("id") % 3 > 0, "AAA"))
    filtered_df = sieved(df, df.filter("id < 200000"), ["id", "code"])
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") < 200_000), count_if(col("id") >= 200_000)
    ).first()
    assert true_positives == 200_000 and false_positives < 200
