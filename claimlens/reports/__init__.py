"""Tables for the management report and the dashboard, each computed from one mart.

They sum the marts' rounded values and take unweighted averages of their rates, so every number
can be reconciled manually against the published mart.
"""
