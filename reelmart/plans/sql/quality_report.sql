SELECT *, failures = 0 AS passed FROM rule_results
