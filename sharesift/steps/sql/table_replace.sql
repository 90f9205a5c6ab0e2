SELECT DISTINCT * FROM yearly_statements
