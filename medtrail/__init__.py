"""medtrail: health-insurance claims analytics on Spark.

Load care and pharmacy claims with their drug catalogs and procedure list,
build member-day timelines with hospital stay phases and cost splits,
enrich and tag claims, and screen yearly drug baskets. See README.md.
"""
