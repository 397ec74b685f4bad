"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, an operator that takes `flights` expects integer measures (see
`cleaning.cast_measures`), does not deduplicate rows, compares codes exactly and treats null as a separate group.
"""
