SELECT * FROM rule_definition
