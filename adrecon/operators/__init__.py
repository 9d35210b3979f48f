"""The relational steps, each a function from DataFrames to a DataFrame:

* ``plan``       scope, package split and term inheritance, child counts,
                 snapshots and change history, orphan and duplicate checks
* ``delivery``   daily roll-up, campaign exclusion, de-duplication,
                 restatements, row rules and delivery summaries
* ``costing``    match the roll-up to the plan and price it
* ``reports``    billing, pacing, variance and mismatch reports
* ``timeseries`` trailing totals, flights and anomalies per placement
* ``estimates``  distinct counts, quantiles and heavy hitters
* ``catalog``    report-file lookups and freshness over catalog listings
* ``learning``   month-end forecasts and cost-method suggestions
* ``joins``      the NULL-key-salted left join the steps share
"""
