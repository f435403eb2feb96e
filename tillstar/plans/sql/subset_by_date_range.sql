SELECT *, strftime(t_dat, '%Y-%m') AS month_key FROM working_set
