FROM yearly_statements
