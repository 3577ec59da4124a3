"""The analyses, each as DataFrame functions plus ``*_job(spark, folder)`` wrappers.

* ``pitching``     -- pitcher seasons, career baselines, down years and their trend.
* ``charges``      -- charge file loading, provider tables, charge histograms.
* ``hospitals``    -- busiest hospitals of a state, geocoding, map layers.
* ``rentals``      -- zones, neighborhoods, rental supply and price, map classes.
* ``availability`` -- calendar merge, availability shares, review-score fits, densities.

The ``*_sql`` modules hold reference SQL (DuckDB dialect) computing the same results.
"""
