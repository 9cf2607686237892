"""The data mart and the funnel, revenue, page and product reports.

All take typed events and orders. Rows are not deduplicated unless a function says otherwise.
Monetary amounts are summed as decimals and cast to double only in the output.
"""
