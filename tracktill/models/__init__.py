"""Models trained on the store's historical data.

Each prediction job takes a cutoff date, ``cut``, trains only on data before it, and is evaluated
against later outcomes. It writes ``predictions`` and a single row of ``quality`` metrics under
``output``, logs the metrics, and returns the predictions.
"""
