SELECT date, search, freq, clicks, net_revenue, bounce FROM vdt
