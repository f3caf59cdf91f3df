"""DataFrame -> DataFrame building blocks.

``events`` (delivery normalization, checks, latest delivery, fact merge),
``port_analysis`` (trailing-period and multi-date summaries), ``scoring``
(investment scores), ``reports`` (saved reports and dashboard views),
``exports`` (sheet parsing, summaries, measures, alerts), ``monitoring``,
``quality``, ``constraints``, ``approximate`` (sketches), ``signals``
(forecast, anomalies, growth alerts), ``sequencing`` and ``workbooks``.
"""
