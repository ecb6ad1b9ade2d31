SELECT ticker FROM market_data EXCEPT SELECT ticker FROM issuers
