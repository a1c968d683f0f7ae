"""Jobs: the ClaimsDataset facade, job functions of (spark, folder) and the
reference SQL that states their results."""
