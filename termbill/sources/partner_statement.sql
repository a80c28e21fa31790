SELECT partner, month_label, partner_billing, partner_fd_count FROM partner_statements
