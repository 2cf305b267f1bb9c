"""DataFrame operators: filters, grouped sums, ranking, profiles, value rules, record and paging operators."""
