SELECT eps_max, eps_mean, eps_min FROM {{analyze_log_lines}}
