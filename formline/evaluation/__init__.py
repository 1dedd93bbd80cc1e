"""Model evaluation metrics.

Most functions take *scored rows*, with a ``score`` in [0, 1] and a ``label`` of 0 or 1, and compute metrics grouped by
the ``by`` columns. This allows many models, folds or years to be evaluated in one job.
"""
