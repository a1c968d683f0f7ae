"""Member-keyed jobs when one member holds about a third of all claims.

The skewed tables are derived from the odd-rows copy for the test: a third
of the claim rows are reassigned to the unlinked-claims pseudonym.
"""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from medtrail.plans import queries as q
from medtrail.plans import reference_sql as sql

HOT = "L0000000000"

JOBS = [
    (q.care_timeline, sql.CARE_TIMELINE_SQL),
    (q.care_timeline_compat, sql.CARE_TIMELINE_COMPAT_SQL),
    (q.pharmacy_timeline, sql.PHARMACY_TIMELINE_SQL),
    (q.hospital_stay_episodes, sql.HOSPITAL_STAY_EPISODES_SQL),
    (q.yearly_drug_baskets, sql.YEARLY_DRUG_BASKETS_SQL),
    (q.screen_baskets, sql.SCREENED_BASKETS_SQL),
    (q.dataset_info, sql.DATASET_INFO_SQL),
    (q.filter_cohort, sql.CARE_CLAIMS_OF_COHORT_SQL),
    (q.interpret_all_days, sql.INTERPRETED_DAYS_SQL),
]


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    source = f"{data_root}/odd"
    for path in glob.glob(f"{source}/*.parquet"):
        name = os.path.basename(path)
        if name in ("care_claims.parquet", "pharmacy_claims.parquet"):
            df = spark.read.parquet(path)
            hot = F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0
            out = f"{folder}/_{name}"
            df.withColumn("lidano", F.when(hot, F.lit(HOT)).otherwise(F.col("lidano"))).coalesce(1).write.parquet(out)
            part = glob.glob(f"{out}/part-*.parquet")[0]
            shutil.copyfile(part, f"{folder}/{name}")
        else:
            shutil.copyfile(path, f"{folder}/{name}")
    return folder


def test_hot_member_holds_a_third(spark, skewed):
    care = spark.read.parquet(f"{skewed}/care_claims.parquet")
    share = care.filter(F.col("lidano") == HOT).count() / care.count()
    assert 0.3 < share < 0.45


@pytest.mark.parametrize("job,reference", JOBS, ids=[fn.__name__ for fn, _ in JOBS])
def test_skewed_member(spark, skewed, job, reference):
    problem = diff(job(spark, skewed), duck(skewed), reference)
    assert problem is None, problem
