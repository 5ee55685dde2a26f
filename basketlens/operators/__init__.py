"""DataFrame -> DataFrame operators. Learned steps expose ``fit_*`` (small state) and an apply step."""
