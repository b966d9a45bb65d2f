"""DataFrame-to-DataFrame operators: cleansing, history, marts, ranking, quality, ML, upkeep."""
