"""Column expressions that use only built-in Spark functions and behave the same with ANSI mode on or off."""
