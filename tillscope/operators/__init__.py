"""DataFrame-in, DataFrame-out operators: joins, reports, rankings, sets, quality, baskets."""
