"""Feature jobs: rolling, trend, seasonal and autoregressive terms, scaling, KPIs and projections."""
