SELECT relation, rule, id, ticker, date, close_price FROM ${rule_verdicts} WHERE failed
