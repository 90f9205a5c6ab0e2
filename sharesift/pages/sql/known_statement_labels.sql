-- The labels of the reporting date and the 29 items, without white space, in the order of their columns.
SELECT unnest(labels) AS label, generate_subscripts(labels, 1) AS line_no
FROM (SELECT [
    'Reportingdate', 'Tangibleassets', 'Intangibleasssetsandgoodwill',
    'Investmentsandothernon-currentassets', 'Totalnon-currentassets', 'Inventory/Workinprogress',
    'Tradeandotherreceivables', 'CashandEquivalents', 'Othercurrentassetsandassetheldforresale',
    'TotalofallASSETS', 'Shorttermliabilities', 'Longtermliabilities', 'Otherliabilites/pensionetc',
    'TotalofallLIABILITIES', 'Netassets', 'ShareCapital', 'MinorityInterests', 'Retainedearnings',
    'Sharepremiumaccount', 'OtherEquity', 'TotalEQUITY', 'Cashfromoperatingactivities',
    'Cashflowbeforefinancing', 'Increase/DecreaseinCash', 'Turnover', 'Costofsales', 'GrossProfit',
    'OperatingProfit', 'Pre-Taxprofit', 'Profit/Lossfortheyear'
] AS labels)
